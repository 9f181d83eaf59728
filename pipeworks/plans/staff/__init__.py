"""Jobs for the ``staff`` (employees) and ``addresses`` (partial address records by name) tables."""
