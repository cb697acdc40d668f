"""Tables that Structured Streaming keeps up to date from incoming raw rows."""

from farelake.streaming.live import LiveTable
from farelake.streaming.marts import LiveDailyRevenue, LiveTripPassengerRevenue
from farelake.streaming.mirrors import BoardingLog, CurrentTrips
from farelake.streaming.monitors import PaymentFailureRate, StageDemand, StuckPayments

LIVE_TABLES: dict[str, type[LiveTable]] = {
    table_cls.name: table_cls
    for table_cls in (
        BoardingLog,
        CurrentTrips,
        LiveDailyRevenue,
        LiveTripPassengerRevenue,
        StageDemand,
        PaymentFailureRate,
        StuckPayments,
    )
}
