"""lodgeflow: a Spark warehouse for short-term rental listings and area census data.

Monthly listing drops are loaded without duplicate keys (in batch or as a file
stream), cleaned through bronze, silver and gold layers, kept as a listing
history, shaped into a star schema with monthly marts, and queried for
revenue, demographics, host concentration and mortgage coverage.
"""
