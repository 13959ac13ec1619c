import sys

from meteomart.cli import main

sys.exit(main())
