"""Table-agnostic DataFrame transformations that take columns and bounds as parameters."""
