"""Models trained on purchase history."""
