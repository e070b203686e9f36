"""Operators that turn web pages and documents into training data for language models.

Each module contains one DataFrame operator or a helper that runs inside its tasks. ``queries``
applies the operators to the tables in an input directory. Nothing else in the library imports this
package.
"""
