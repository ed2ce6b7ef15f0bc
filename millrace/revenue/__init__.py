"""Revenue analyses based on the MRR waterfall: roll-ups, drill-downs, retention, concentration and contracts.

Most of them take `steps`, the result of `millrace.models.intermediate.mrr_steps`.
"""
