-- The processed table: every processed tick in the 35-column layout.
{processed_ticks}
