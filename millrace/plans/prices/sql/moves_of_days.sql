-- The moves in a relation `days`, which lists the `prices` of each symbol and day in order.
SELECT
    symbol, quote_day, len(prices) AS quotes,
    unnest(list_reduce(
        [{rises: 0::BIGINT, falls: 0::BIGINT, anchor: price} FOR price IN prices],
        lambda state, step: if(
            abs(step.anchor - state.anchor) > 0.01::DOUBLE * abs(state.anchor),
            {
                rises: state.rises + (step.anchor > state.anchor)::INT,
                falls: state.falls + (step.anchor < state.anchor)::INT,
                anchor: step.anchor
            },
            state
        )
    ))
FROM days
