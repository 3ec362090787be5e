"""DataFrame -> DataFrame transforms over raw and clean trades."""
