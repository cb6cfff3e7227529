"""Column expressions for dates, money and labels.

Logic shared with catalog views is defined once as SQL and wrapped for the DataFrame API.
"""
