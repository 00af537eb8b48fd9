"""Jobs: the operators wired to the order tables, one function per query.

Every job takes a Spark session and the folder that holds the order tables, and returns a
DataFrame; nothing is collected to the Spark driver.
"""
