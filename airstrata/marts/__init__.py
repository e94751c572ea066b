"""Data marts for the ``dm`` layer. No other warehouse layer depends on them."""
