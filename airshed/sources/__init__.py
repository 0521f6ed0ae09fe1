"""Inputs and outputs: tables, CSV zones, the result store, JDBC and the topic."""
