"""The standard sales, browsing and stock reports, and the two published views."""
