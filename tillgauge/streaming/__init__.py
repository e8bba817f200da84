"""The retailer's streaming jobs.

Each job takes a session, an input directory and an output directory for its checkpoint and result
table. A call processes all data that has arrived since the previous run and returns the table. With an
``interval`` such as ``"1 minute"`` it keeps running instead. No job uses a watermark, because
late-arriving records must always be counted.
"""
