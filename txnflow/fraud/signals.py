"""Numeric fraud signals computed from a single record, as SQL expressions.

A signal is null when the record lacks the data to compute it. No signal needs history, so stream
scoring is stateless. None uses the profile, which is unrelated to the account.
"""

_FUNDS = "abs(transactionamount) + if(accountbalance < 0, 0, accountbalance)"
_GAP_SECONDS = "timestampdiff(SECOND, previoustransactiondate, transactiondate)"

BEHAVIOUR_SIGNALS = {
    "log_amount": "ln(1 + abs(transactionamount))",
    "share_of_funds": f"abs(transactionamount) / (1 + {_FUNDS})",
    "log_attempts": "ln(loginattempts)",
    "log_duration": "ln(1D + transactionduration)",
    "at_night": "double(hour(transactiondate) < 5)",
    "in_burst": f"double({_GAP_SECONDS} BETWEEN 0 AND 600)",
}
CONTEXT_SIGNALS = {
    "is_debit": "double(lower(trim(transactiontype)) = 'debit')",
    "is_online": "double(lower(trim(channel)) = 'online')",
}
# Input columns required by the signals.
SIGNAL_FIELDS = [
    "transactionamount",
    "accountbalance",
    "loginattempts",
    "transactionduration",
    "transactiondate",
    "previoustransactiondate",
    "transactiontype",
    "channel",
]
