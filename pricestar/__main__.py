"""``python -m pricestar <query> <input_dir>``: see :mod:`pricestar.cli`."""

from pricestar.cli import main

main()
