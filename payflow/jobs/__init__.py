"""Deployable jobs. The caller supplies the sources, sinks and checkpoint locations.

Functions named ``start_*`` start a streaming job and return immediately; the rest block until done.
"""
