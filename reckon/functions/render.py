"""Text rendering of order and receipt records in the project's export format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Record formats for export; ``%s`` prints a null as ``null`` (quoted fields stay quoted).
ORDER_LINE_FORMAT = "OrderEvent{orderNo='%s', payOrderNo='%s', eventTime=%s}"
RECEIPT_LINE_FORMAT = "ReceiptEvent{payOrderNo='%s', channelCode='%s', eventTime=%s}"


def order_line(order_no: Column, pay_order_no: Column, event_time: Column) -> Column:
    return F.format_string(ORDER_LINE_FORMAT, order_no, pay_order_no, event_time)


def receipt_line(pay_order_no: Column, channel_code: Column, event_time: Column) -> Column:
    return F.format_string(RECEIPT_LINE_FORMAT, pay_order_no, channel_code, event_time)


def word_count_line(word: Column, count: Column) -> Column:
    """``word : count``, the format of a word-count result line."""
    return F.format_string("%s : %s", word, count)
