"""End-to-end jobs and reports over a deployment folder of tables.

Every function here takes the session and the folder holding the tables
(plus job parameters) and returns a DataFrame; jobs that publish also write
their outputs.  Parameters default to the packaged example run; pass your own.
"""
