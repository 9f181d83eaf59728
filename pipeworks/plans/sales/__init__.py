"""Jobs for retail orders and clickstream events."""
