"""Command-line entry point."""

from loanstream.cli import main

if __name__ == "__main__":
    main()
