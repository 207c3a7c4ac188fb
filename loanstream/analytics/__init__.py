"""Loan portfolio reports: funding, pricing, incomes and sampling."""
