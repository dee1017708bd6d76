"""Entry points that run each job against a dataset directory, as functions of ``(spark, data_dir)``.

Plans never modify the dataset. When a job maintains tables or reads directories of files, its plan
sets them up in a dedicated scratch warehouse. Each ``*_sql`` module is a plain DuckDB SQL reference
implementation of its sibling module, which the tests compare against.
"""
