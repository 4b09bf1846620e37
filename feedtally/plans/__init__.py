"""Predefined jobs that run against an archive directory or a live system's warehouse and logs.

Every public function in these modules is called as `plan(spark, source)` and returns a DataFrame.
Plans that write data read it back and return it. Plans that rebuild posts, facts or labels write
to a new scratch warehouse, so no plan modifies its input tables.
"""
