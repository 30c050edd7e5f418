"""Sinks: databases, topics, search indexes, files and the console.

Every sink is safe to call again for the same micro-batch: JDBC appends can
replace a batch's rows, index actions carry stable document ids, and file
outputs overwrite their own batch folder.  Endpoints and credentials are
always caller-supplied options.
"""
