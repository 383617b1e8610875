"""Query plans over a folder of tables, and the jobs that write the outputs.

``queries`` holds one function per published query, each taking a session
and the folder holding the tables and returning a lazy DataFrame; ``jobs``
holds the batch jobs that write the historic series and the published
tables; ``expected_sql`` states many of the queries in plain SQL, as a
second, independent formulation used by the tests.
"""
