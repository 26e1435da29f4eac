"""Generic DataFrame operators, parameterised by column names."""

from starmart.operators.joins import null_safe_join
from starmart.operators.dedup import keep_first, latest_by
from starmart.operators.keys import dense_key
from starmart.operators.quality import (Rule, row_rule, evaluate_rules, summarize_report,
                                        enforce_gate, QualityGateError)

__all__ = [
    "null_safe_join", "keep_first", "latest_by", "dense_key",
    
    "Rule", "row_rule", "evaluate_rules", "summarize_report", "enforce_gate",
    "QualityGateError",
]
