"""End-to-end jobs chaining the operators from the bronze tables."""
