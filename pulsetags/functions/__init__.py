"""Column functions: text framing, tokenising, cleaning, rounding and scoring."""
