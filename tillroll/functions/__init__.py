"""Column helpers shared by the analyses."""
