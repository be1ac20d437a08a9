"""The warehouse models and jobs, composed from the generic operators."""
