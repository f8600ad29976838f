"""Column expressions: fiscal calendar, strict time parsing, money totals and nested records."""
