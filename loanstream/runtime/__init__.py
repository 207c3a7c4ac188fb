"""What jobs need from the cluster: folders, scratch space, settings and versioned outputs."""
