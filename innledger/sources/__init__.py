"""Reading landed files and source tables; writing and reading bronze periods."""
