"""Generic DataFrame operators, independent of the flight and weather domains.

They are designed for skewed keys: they aggregate before shuffling, and bound every window
partition by a calendar period or a salt.
"""
