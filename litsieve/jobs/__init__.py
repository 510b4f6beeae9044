"""Entry points that read folders or stored tables, apply operators and write the results.

Writes are atomic, so a job can be safely interrupted at any time and rerun.
"""
