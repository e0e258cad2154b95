"""Default run parameters used when a job is started with only a table folder.

The monthly jobs run for the month of ``AS_OF``; the daily alert runs at ``NOW``.
Both sit inside the period the source tables cover, so a run over the shipped
tables exercises every branch of the jobs.
"""

from __future__ import annotations

import datetime as dt

# Run date of the monthly jobs (mid-month, so business-day pacing is partial).
AS_OF = dt.date(2025, 6, 14)

# Run time of the daily alert (a Monday morning after the outbox's last day).
NOW = dt.datetime(2025, 6, 16, 9, 0, 0)

# Holidays removed from business-day counts; empty unless a run passes its own.
HOLIDAYS: tuple[dt.date, ...] = ()

# Inactivity alert settings.
ALERT_ID = 19
ALERT_TITLE = "Corretores sem cotação"
ALERT_DEADLINE = "08:30:00"
ALERT_TEMPLATE = (
    "<p>Olá {{39}},</p><p>{{40}}</p>"
    "<p>Corretores com cotação no mês: {{41}} ({{42}}).</p><p>{{8}}</p><img src=\"{{28}}\"/>"
)

# Proposal list settings.
PROPOSAL_SYSTEM = "CORESYS"
PROPOSAL_LINE = "AUT"

# Days after a month's end before a monthly fact row counts as late.
CLOSE_DAYS = 5
