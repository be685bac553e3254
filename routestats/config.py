"""Defaults shared by the operators."""

from __future__ import annotations

# How many DEXes the ranking view keeps per chain.
DEFAULT_TOP_K = 15

# Largest lookup list (exclusions, enabled chains) turned into an in-list
# literal; longer lists are joined instead of inlined.
MAX_INLINE_KEYS = 10_000

# Size bound under which a key table may be broadcast.
MAX_BROADCAST_ROWS = 1_000_000
