-- stream_order_state: after the whole change log has arrived, every order's current state.
SELECT * FROM c_orders
