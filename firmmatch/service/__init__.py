"""Calls to a remote business directory service, made in parallel from the cluster's tasks."""
