"""Models trained on the loan book: interest rates, grades, defaults and borrower segments."""
