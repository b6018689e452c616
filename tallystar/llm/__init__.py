"""Text corpus preprocessing for LLM training. The warehouse does not depend on this package."""
