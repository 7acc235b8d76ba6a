import sys

from cotejo.cli import main

sys.exit(main())
