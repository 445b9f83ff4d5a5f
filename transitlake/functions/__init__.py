"""Column expressions: value parsing, geodesy and text formatting."""
