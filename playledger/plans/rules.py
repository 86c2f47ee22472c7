"""The warehouse's 23 data quality checks, in report order."""

from playledger.operators.checks import DateOrder, ForeignKey, NotNull, Rule

WAREHOUSE_RULES: tuple[Rule, ...] = (
    NotNull("dim_user", "user_id"),
    NotNull("dim_user_registration", "user_registration_id"),
    NotNull("dim_user_registration", "user_id"),
    NotNull("dim_plan", "plan_id"),
    NotNull("dim_plan", "payment_frequency_code"),
    NotNull("dim_payment_frequency", "payment_frequency_code"),
    NotNull("dim_channel", "channel_code"),
    NotNull("dim_status", "status_code"),
    NotNull("fact_play_session", "play_session_id"),
    NotNull("fact_play_session", "user_id"),
    NotNull("fact_play_session", "channel_code"),
    NotNull("fact_play_session", "status_code"),
    NotNull("fact_user_plan", "user_registration_id"),
    NotNull("fact_user_plan", "plan_id"),
    NotNull("fact_payment_detail", "payment_detail_id"),
    ForeignKey("fact_play_session", "dim_user", "user_id"),
    ForeignKey("fact_play_session", "dim_channel", "channel_code"),
    ForeignKey("fact_play_session", "dim_status", "status_code"),
    ForeignKey("fact_user_plan", "dim_plan", "plan_id"),
    ForeignKey("fact_user_plan", "dim_user_registration", "user_registration_id"),
    ForeignKey("fact_user_plan", "fact_payment_detail", "payment_detail_id"),
    DateOrder("fact_user_plan", "start_date", "end_date"),
    DateOrder("fact_play_session", "start_datetime", "end_datetime"),
)
