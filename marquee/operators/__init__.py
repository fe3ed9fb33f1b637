"""Relational building blocks composed from DataFrame operations."""

from marquee.operators.copies import expand_copies
from marquee.operators.latest import latest_by
from marquee.operators.membership import not_in_filter

__all__ = ["expand_copies", "latest_by", "not_in_filter"]
