"""Query plan helpers shared by the operators: skew-resistant joins, rankings and windows.

Word frequencies are so skewed that one key can account for a third of a table. These helpers return
the same rows as a plain join or window, without sending all rows of a hot key to one task.
"""
