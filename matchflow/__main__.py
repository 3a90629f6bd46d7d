from matchflow.cli import main

raise SystemExit(main())
