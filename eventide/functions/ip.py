"""IPv4 text and numbers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated decimal octets of 1-3 digits; leading zeros allowed, no spaces.
DOTTED_RE = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def ipv4_to_long(text: Column) -> Column:
    """Unsigned 32-bit number of a dotted IPv4 address; NULL when malformed or an octet exceeds 255."""
    parts = F.split(text, r"\.")
    octets = [F.get(parts, i).cast("long") for i in range(4)]
    in_range = None
    for o in octets:
        c = o <= 255
        in_range = c if in_range is None else (in_range & c)
    number = octets[0] * (1 << 24) + octets[1] * (1 << 16) + octets[2] * (1 << 8) + octets[3]
    return F.when(text.rlike(DOTTED_RE) & in_range, number)


def is_dotted(text: Column) -> Column:
    """True when the text has the dotted four-octet shape with every octet 0-255."""
    return ipv4_to_long(text).isNotNull()
