"""Spark data warehouse for a recruitment agency: builds a validated star schema and reports from CRM and finance exports."""
