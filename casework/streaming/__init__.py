"""Structured Streaming jobs that keep KPIs, caseloads, sign-ins and recorded contacts current."""
