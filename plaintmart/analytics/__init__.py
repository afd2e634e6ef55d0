"""Trends, company comparisons and market signals, computed on staged complaints.

Every analysis first aggregates complaints to counts, which Spark partially aggregates before the shuffle.
Windows and joins then run on those counts, so a high-volume company or state does not cause data skew.
"""
