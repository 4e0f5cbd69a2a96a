from celscope.cli import main

raise SystemExit(main())
