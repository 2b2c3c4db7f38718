"""Column expressions shared by the jobs; all run inside the JVM."""

from millstone.functions.hashing import hash_unit
from millstone.functions.numbers import NUMBER, parse_number

__all__ = ["hash_unit", "NUMBER", "parse_number"]
