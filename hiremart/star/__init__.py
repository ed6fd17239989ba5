"""The star schema: eight dimensions, five fact tables, monthly exchange rates and the access list.

Fact rows are never dropped. Unmatched foreign keys map to the dimension's Unknown member (key -1),
so all totals reconcile with the source.
"""
