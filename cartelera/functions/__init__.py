"""Reusable column expressions: text folding, exact rounding, date parsing."""
