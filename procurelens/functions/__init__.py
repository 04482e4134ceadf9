"""Column expressions for parsing raw values, rounding, GSTINs, text and the tax calendar."""
