"""Road calculations, implemented as DataFrame transformations that write no output.

Every key includes the period, so a single call processes all periods in its input. Unless a
function states otherwise, strings are compared exactly and rows are not deduplicated.
"""
