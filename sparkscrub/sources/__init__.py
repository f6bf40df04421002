"""Reading and writing tables."""

__all__ = []
