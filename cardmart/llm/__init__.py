"""Operators that prepare language-model training data: filtering, de-duplication, masking, tokenizing, scoring."""
