"""Text, page and vector preparation for language-model training data."""
