"""Order book snapshots: a market's full price ladders and matched volume at a point in time."""
