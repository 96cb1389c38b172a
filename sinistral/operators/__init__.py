"""DataFrame-to-DataFrame operators of the claims-expense job and its quality reports."""
