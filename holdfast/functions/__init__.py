"""Expression builders. Those applied to many columns take and return SQL strings."""
