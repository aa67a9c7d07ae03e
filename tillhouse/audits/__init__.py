"""Audits of CSV deliveries, stored data and table layouts."""
