"""Statistical models of diets and names. All are deterministic for a given input."""
