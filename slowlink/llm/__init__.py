"""Operators that prepare text for training language models, independent of the road package."""
