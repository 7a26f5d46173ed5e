"""Expressions shared by the operators: measures, comparisons, keys and markup.

Most are Spark SQL strings, which can be defined before a session exists and are sent to the JVM in
one call. Building a `Column` takes several calls per expression node.
"""
